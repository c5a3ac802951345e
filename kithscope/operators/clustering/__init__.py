"""K-means: fitting, centre initialisation, cluster assignment and evaluation."""
