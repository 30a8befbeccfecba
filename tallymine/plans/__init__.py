"""Query plan helpers for large, skewed tables: size-checked broadcasts, rankings and materialization."""
