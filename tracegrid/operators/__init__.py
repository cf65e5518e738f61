"""DataFrame transformations that turn raw samples into L0 and L1 data."""
