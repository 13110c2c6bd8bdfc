"""DataFrame -> DataFrame operators: football, basketball, posts, aliases, sentiment, social, reports."""
