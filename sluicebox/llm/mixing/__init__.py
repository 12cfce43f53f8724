"""Mix data sources to target weights using balanced sampling."""
