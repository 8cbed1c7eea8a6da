-- Copy of the stage type dimension.
SELECT id, name, label, defaultOrder AS default_order, createdAt AS created_at,
       updatedAt AS updated_at, deletedAt AS deleted_at
FROM stage_types
