"""Composed jobs: the savable cleaning-and-feature job, the loading runs and the model builds."""
