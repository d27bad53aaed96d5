"""Table builders and analyses composed from the operators."""
