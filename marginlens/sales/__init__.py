"""Revenue, profit and discount metrics computed from the clean orders."""
