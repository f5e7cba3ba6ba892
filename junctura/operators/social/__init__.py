"""Path, reachability and community analysis for a graph of users and typed relationships."""
