"""Text operators for building language-model training data: filters, scans, scores and token ids."""
