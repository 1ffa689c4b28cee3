"""Models that forecast next month's spending, with utilities to evaluate and compare them."""
