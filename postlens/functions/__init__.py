"""Column builders shared by every job (see ``postlens.functions.columns``)."""
