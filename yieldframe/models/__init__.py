"""Training, validation, scoring and explanation of tree-based yield models."""
