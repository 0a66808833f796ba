"""Statistical models over the fact tables: return on spend and order outcomes."""
