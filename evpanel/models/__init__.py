"""Linear return models: fits, searches, versions, and scoring with the user's own model."""
