"""Random forest classification of expense categories, trained on manually labelled data."""
