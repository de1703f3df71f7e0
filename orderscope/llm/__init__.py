"""Operations for preparing language-model training data at scale: scoring,
filtering, deduplication, mixing, sharding and packing of document tables."""
