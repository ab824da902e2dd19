"""Population, unemployment and crime indicators per commune."""
