"""Column expressions for tokens, feed fields, HTML markup, links and deterministic sampling."""
