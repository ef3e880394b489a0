"""NumPy helpers that tasks apply to the pictures of one Arrow batch."""
