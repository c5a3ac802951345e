"""Graph algorithms on the follow network."""
