"""Generic DataFrame operators, independent of the card model."""
