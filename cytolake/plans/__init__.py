"""Pipeline stages of a study. Each stage reads stored input, composes operators and writes its output."""
