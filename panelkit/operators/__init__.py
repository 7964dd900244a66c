"""Generic DataFrame transformations that work on any table and do not depend on the bank's schema."""
