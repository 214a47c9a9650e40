"""Match-domain plans: the model builder, team sides, analyses and reports."""
