"""Pizza order analytics: volume, timing, customers and customisations."""
