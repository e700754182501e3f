"""Table operators: cleaning, modeling, quality, governance, layout, history and reports."""
