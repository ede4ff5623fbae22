"""DuckDB SQL equivalents of the plans in :mod:`tallyloom.plans.signs` that need no pixel processing."""

FIRST_IMAGES_OF_RANDOM_CLASSES = """
SELECT label, image_id, height, width FROM sign_images
WHERE split = 'test' AND label BETWEEN 0 AND 42 AND height > 0 AND width > 0
  AND octet_length(rgb) = 3::HUGEINT * height * width
QUALIFY image_id = min(image_id) OVER (PARTITION BY label)
ORDER BY md5('42:class:' || label) LIMIT 3"""
