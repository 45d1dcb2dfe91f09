"""The three toxicity classifiers and their model directory."""
