"""Models trained on the readings archive and the link graph."""
