"""Query patterns that keep tasks balanced when keys are heavily skewed."""
