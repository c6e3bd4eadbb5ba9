"""The sales mart, the six standard reports, and the common business queries they support."""
