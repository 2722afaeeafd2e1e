"""Training-corpus operators: clean, deduplicate, score, tokenize, pack and store documents."""
