"""Models trained on the cleaned orders. Predictive models can hold out recent days and report actuals for backtesting."""
