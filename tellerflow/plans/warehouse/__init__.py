"""Build, incrementally load and repair the star schema."""
