"""Training-data operators: deduplicate, score, decontaminate, mix, shard and tokenize text."""
