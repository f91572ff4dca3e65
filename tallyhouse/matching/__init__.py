"""Entity resolution between systems that share no customer id."""
