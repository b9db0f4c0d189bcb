"""Analysis of transaction pricing, fee replacements and nonce blocking."""
