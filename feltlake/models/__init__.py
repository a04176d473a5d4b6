"""Models trained on stored hand histories: playing styles, predictions and integrity screening."""
