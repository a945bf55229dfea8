"""The classifier: a frozen encoder and a two-layer head, with training code and a model registry."""
