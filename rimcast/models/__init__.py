"""Models fitted on the training table: the selection random forest, PCA and player archetypes."""
