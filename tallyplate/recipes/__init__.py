"""Recipes, customer-requested modifications, and the resulting ingredient usage."""
