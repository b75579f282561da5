"""Column helpers and scalable building blocks shared by the operators."""
