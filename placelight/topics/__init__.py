"""Crowdsourced topic labels for reviews and a classifier trained on them."""
