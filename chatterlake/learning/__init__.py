"""Models trained on warehouse data. Predictive models hold out the last week for evaluation."""
