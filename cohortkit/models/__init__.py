"""Feature encoders, classifiers, regressors, clustering models and model selection."""
