"""Consumer credit transformations, from feed parsing to portfolio reporting."""
