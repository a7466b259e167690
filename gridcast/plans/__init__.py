"""The jobs: cleaning, profiling, feature building and forecasting, as lazy DataFrame plans."""
