"""Daily search interest in technologies, per country."""
