"""Row-level expressions. Nothing in this package reads, shuffles or collects data."""
