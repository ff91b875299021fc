"""The marts' stages, whole loads and the reports built on them."""
