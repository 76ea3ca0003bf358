"""Weakly supervised toxicity scoring: labeling functions, a generative label model, and a linear classifier."""
