"""DataFrame transformations. They take all configuration as arguments and do not write outputs."""
