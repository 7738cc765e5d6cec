"""DataFrame-to-DataFrame operators: preparation, attribution, breakdowns, nesting."""
