"""DataFrame inference with pluggable speech, vision and language models."""
