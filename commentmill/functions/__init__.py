"""Column expressions for array serialization, JSON validation, ids, scores, time bucketing and tokenization."""
