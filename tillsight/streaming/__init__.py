"""Result tables maintained incrementally from streaming or batch input."""
