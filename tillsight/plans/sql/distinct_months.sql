SELECT DISTINCT month FROM cleaned
