"""The four classifiers, and the model store from which scoring jobs load fitted models."""
