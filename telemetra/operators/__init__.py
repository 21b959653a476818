"""Row-level table changes and skew-safe ordered operators."""
