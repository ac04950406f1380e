"""Remaining useful life (RUL) and failure risk models, fitted separately for each dataset."""
