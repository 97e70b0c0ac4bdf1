"""Jobs that prepare text corpora for language-model training: deduplication, decontamination,
filtering, scoring, tokenization and vector search."""
