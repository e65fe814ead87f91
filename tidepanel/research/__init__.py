"""Cross-sectional research: scaling, portfolio sorts, factor diagnostics and similarity."""
