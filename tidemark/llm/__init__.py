"""Operations on text corpora for training language models: cleaning, deduplication, scoring, search and mixing."""
