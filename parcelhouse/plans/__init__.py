"""The warehouse model as DataFrame plans: staging, intermediate models, dimensions and facts."""
