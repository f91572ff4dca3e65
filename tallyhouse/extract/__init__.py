"""Extract tables from human-readable reports, parsing files in parallel and each file sequentially."""
