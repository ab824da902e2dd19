"""Model datasets and analyses built from election results joined with indicators."""
