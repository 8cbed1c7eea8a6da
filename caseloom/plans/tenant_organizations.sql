-- Organizations holding a contract of owner 21, soft-deleted ones included.
SELECT o.id, o.name, o.routingOrg AS routing_org, o.famlinkId AS famlink_id,
       o.regionId AS region_id, o.createdAt AS created_at, o.updatedAt AS updated_at,
       o.deletedAt AS deleted_at
FROM organizations o
WHERE o.id IN (SELECT contractedOrganizationId FROM organization_contracts WHERE contractOwnerId = 21)
